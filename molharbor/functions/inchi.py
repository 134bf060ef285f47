"""Column expressions for InChIs and InChIKeys, treated as strings with no chemical parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of the InChI double-bond and tetrahedral stereo layers.
STEREO_LAYERS = ("/b", "/t")

# Prefixes of the charge, proton and isotope layers.
VARIANT_LAYERS = ("/q", "/p", "/i")

# Patterns that match entire layers: the four stereo layers, and the charge and proton layers.
_STEREO_PATTERN = "/[btms][^/]*"
_CHARGE_PATTERN = "/[qp][^/]*"

# Whitespace that copy-paste leaves around a value, including the non-breaking space.
PADDING = " \t\r\n\u00a0"

# Standard InChIKey format.
INCHIKEY_PATTERN = r"\A[A-Z]{14}-[A-Z]{10}-[A-Z]\z"


def strip_stereo(inchi: Column | str) -> Column:
    """Truncate an InChI before its first stereo layer.

    This also removes all later layers, including isotopes. An InChI without stereo layers is
    unchanged.
    """
    return _substring_before_any(inchi, STEREO_LAYERS)


def skeleton(inchi: Column | str) -> Column:
    """Trim an InChI and keep its formula, connectivity and hydrogen layers; null if empty."""
    return F.nullif(
        _substring_before_any(strip_whitespace(inchi), STEREO_LAYERS + VARIANT_LAYERS),
        F.lit(""),
    )


def layer_differences(left: Column | str, right: Column | str) -> dict[str, Column]:
    """Flag stereo, charge and isotope differences between two InChIs with the same skeleton.

    The isotope layer may have its own stereo sublayers. These describe the isotope labels, so
    they are compared only when the labels match.
    """

    def extract_layers(inchi: Column | str) -> list[Column]:
        trimmed = strip_whitespace(inchi)
        main = F.substring_index(trimmed, "/i", 1)
        isotopic = F.substr(trimmed, F.length(main) + 1)
        return [
            F.regexp_extract_all(main, F.lit(_STEREO_PATTERN), 0),
            F.regexp_extract_all(main, F.lit(_CHARGE_PATTERN), 0),
            F.regexp_replace(isotopic, _STEREO_PATTERN, ""),
            isotopic,
        ]

    stereo, charge, labels, isotopic = (
        a != b for a, b in zip(extract_layers(left), extract_layers(right))
    )
    return {
        "stereo_differs": stereo | (isotopic & ~labels),
        "charge_differs": charge,
        "isotope_differs": labels,
    }


def strip_stereo_ignore_case(inchi: Column | str) -> Column:
    """Truncate an InChI before its first stereo layer, ignoring case.

    The formula is skipped so that one such as 'BrH' is not mistaken for a stereo layer.
    """
    return F.regexp_replace(inchi, r"(?is)\A([^/]*+/[^/]*+.*?)/[bt].*", "$1")


def strip_whitespace(inchi: Column | str) -> Column:
    """Trim leading and trailing whitespace from an InChI."""
    return F.btrim(inchi, F.lit(PADDING))


def strip_prefix(inchi: Column | str) -> Column:
    """Remove the 'InChI=' prefix, ignoring case."""
    return F.regexp_replace(inchi, r"(?i)\AInChI=", "")


def tolerant_form(inchi: Column | str) -> Column:
    """Normalize an InChI by trimming, removing the prefix and lowercasing; null if empty.

    Case distinguishes cobalt (Co) from carbon and oxygen (CO), so matching on normalized values
    can produce false positives.
    """
    return F.nullif(F.lower(strip_prefix(strip_whitespace(inchi))), F.lit(""))


def is_well_formed_key(inchikey: Column | str) -> Column:
    """Check whether a string exactly matches the standard InChIKey format."""
    return F.rlike(inchikey, F.lit(INCHIKEY_PATTERN))


def _substring_before_any(text: Column | str, delimiters: tuple[str, ...]) -> Column:
    for delimiter in delimiters:
        text = F.substring_index(text, delimiter, 1)
    return text
