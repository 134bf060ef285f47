"""Structure column definitions shared by the feed and the store."""

from __future__ import annotations

from dataclasses import dataclass

KEY = "chem_id"
TEXT_COLUMNS = ("smiles", "std_inchi", "std_inchikey")
STRUCTURE_COLUMNS = (KEY, *TEXT_COLUMNS)
STRUCTURE_SCHEMA = (
    "chem_id bigint, smiles string, std_inchi string, std_inchikey string"
)
INCHIKEY_LENGTH = 27

# Names and types of the lineage columns that some jobs store with each row.
LABEL_TYPES = {
    "file_path": "string",
    "archive_dir": "string",
    "feed_date": "date",
    "run_date": "date",
}


@dataclass(frozen=True)
class FileFormat:
    """A publisher's header names for the structure columns and its ID pattern."""

    chem_id: str = "Compound ID"
    smiles: str = "SMILES"
    std_inchi: str = "Standard InChi"
    std_inchikey: str = "Standard InChiKey"
    id_pattern: str = "[0-9]{1,18}"

    @property
    def header_names(self) -> dict[str, str]:
        """The header name of each structure column."""
        return {column: getattr(self, column) for column in STRUCTURE_COLUMNS}


DEFAULT_FORMAT = FileFormat()
