"""Match in-house compounds against the patent store and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molharbor.jobs.link_history import update_link_history
from molharbor.operators import link_reports, sightings
from molharbor.operators.dedup import keep_first
from molharbor.operators.linking import link_compounds
from molharbor.operators.screening import filter_accepted_rows
from molharbor.plans import sql
from molharbor.plans.loads import DAILY_DEDUP_CTE
from molharbor.schema import KEY
from molharbor.sinks.table import VersionedTable
from molharbor.sources.tables import read_delivered_rows, read_table, read_tables
from molharbor.storage import make_output_path


def _read_compounds_and_store(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "house_compounds", "structures")


def link_compounds_tiered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link compounds by exact InChI, then retry unmatched ones without stereochemistry."""
    return link_compounds(*_read_compounds_and_store(spark, data_dir))


TIERED_LINKS_SQL = (
    f"SELECT compound_id, chem_id, match_type FROM ({sql.select_links()})"
)


def link_compounds_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link compounds on the full InChI only, so stereochemistry must match."""
    links = link_compounds(
        *_read_compounds_and_store(spark, data_dir), ignore_stereo=False
    )
    return links.drop("match_type")


EXACT_LINKS_SQL = """
    SELECT compound_id, chem_id FROM house_compounds JOIN structures ON std_inchi = inchi"""


def unmatched_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds with no exact match and count their matches without stereochemistry."""
    return link_reports.without_exact_match(*_read_compounds_and_store(spark, data_dir))


UNMATCHED_COMPOUNDS_SQL = f"""
    SELECT compound_id, inchi, flat_inchi,
           (SELECT count(*) FROM structures WHERE std_inchi = flat_inchi) AS fallback_matches
    FROM (SELECT *, {sql.strip_stereo("inchi")} AS flat_inchi FROM house_compounds)
    ANTI JOIN ({EXACT_LINKS_SQL}) USING (compound_id)"""


def link_stereoisomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patented stereoisomers of compounds that match in neither tier."""
    return link_reports.stereoisomer_links(*_read_compounds_and_store(spark, data_dir))


STEREOISOMER_LINKS_SQL = f"""
    SELECT DISTINCT compound_id, chem_id, std_inchi
    FROM house_compounds ANTI JOIN ({sql.select_links()}) USING (compound_id)
    JOIN structures ON {sql.strip_stereo("std_inchi")} = {sql.strip_stereo("inchi")}
    WHERE compound_id IS NOT NULL"""


def link_same_skeleton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patented isomers, ions and isotopic forms of compounds that match in neither tier."""
    return link_reports.skeleton_links(*_read_compounds_and_store(spark, data_dir))


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\xa0]+|[\s\xa0]+$', '', 'g')"


def _build_skeleton_links_sql(compounds_table: str) -> str:
    def select_inchi_layers(table: str, inchi_col: str) -> str:
        return f"""(
            SELECT *, regexp_replace({_trim_sql(inchi_col)}, '(?s)/[qpbti].*', '') AS skeleton,
                   string_split({_trim_sql(inchi_col)}, '/')[2:] AS parts,
                   coalesce(list_position([p[1] FOR p IN parts], 'i'), len(parts) + 1) AS i,
                   [p FOR p IN parts[:i - 1] IF p[1] IN ('b', 't', 'm', 's')] AS stereo,
                   [p FOR p IN parts[:i - 1] IF p[1] IN ('q', 'p')] AS charge,
                   [p FOR p IN parts[i:] IF p[1] NOT IN ('b', 't', 'm', 's')] AS labels
            FROM {table})"""

    return f"""
        WITH own AS (SELECT DISTINCT compound_id, inchi FROM {compounds_table} WHERE compound_id NOTNULL),
        missed AS (
            FROM own WHERE compound_id NOT IN (
                SELECT compound_id FROM own
                WHERE inchi IN (SELECT std_inchi FROM structures)
                   OR {sql.strip_stereo("inchi")} IN (SELECT std_inchi FROM structures)))
        SELECT compound_id, inchi, chem_id, std_inchi,
               a.stereo <> b.stereo OR a.labels = b.labels AND a.parts[a.i:] <> b.parts[b.i:]
                   AS stereo_differs,
               a.charge <> b.charge AS charge_differs, a.labels <> b.labels AS isotope_differs,
               CASE WHEN charge_differs OR isotope_differs THEN 'charge_or_isotope'
                    WHEN stereo_differs THEN 'stereoisomer' ELSE 'identical' END AS relation
        FROM {select_inchi_layers("missed", "inchi")} a JOIN {select_inchi_layers("structures", "std_inchi")} b
        USING (skeleton) WHERE skeleton <> ''"""


SKELETON_LINKS_SQL = _build_skeleton_links_sql("house_compounds")


def link_charged_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patented forms of compounds that were registered as ions and match in neither tier."""
    tables = read_tables(spark, data_dir, "charged_compounds", "structures")
    return link_reports.skeleton_links(*tables)


CHARGED_FORM_LINKS_SQL = _build_skeleton_links_sql("charged_compounds")


def link_misspelt_inchis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links missed only because of whitespace, a missing prefix or case, for data cleanup."""
    return link_reports.misspelt_links(*_read_compounds_and_store(spark, data_dir))


MISSPELT_LINKS_SQL = f"""
    WITH missed AS (
        SELECT DISTINCT compound_id, inchi, string_split(inchi, '/') AS parts,
               list_position([lower(p[1]) IN ('b', 't') FOR p IN parts[3:]], true) + 1 AS kept
        FROM house_compounds ANTI JOIN ({sql.select_links()}) USING (compound_id)
        WHERE compound_id IS NOT NULL),
    tried AS (
        SELECT *, {_trim_sql("form")} AS a, regexp_replace(a, '(?i)^inchi=', '') AS bare_a
        FROM (SELECT *, inchi AS form, 'exact' AS match_type FROM missed
              UNION ALL
              SELECT *, array_to_string(parts[:kept], '/'), 'no_stereo' FROM missed)),
    stored AS (
        SELECT *, {_trim_sql("std_inchi")} AS b, regexp_replace(b, '(?i)^inchi=', '') AS bare_b
        FROM structures)
    SELECT compound_id, inchi, chem_id, std_inchi,
           CASE WHEN a = b THEN 'spaces' WHEN bare_a = bare_b THEN 'prefix' ELSE 'case' END
               AS difference,
           match_type
    FROM tried JOIN stored ON lower(bare_a) = lower(bare_b) WHERE bare_a <> ''
    QUALIFY match_type = min(match_type) OVER (PARTITION BY compound_id)"""


def link_coverage_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each compound set's patent coverage by match tier and its ambiguous match count."""
    return link_reports.coverage_by_set(*_read_compounds_and_store(spark, data_dir))


SET_COVERAGE_SQL = f"""
    WITH tiers AS (
        SELECT compound_id, match_type, count(DISTINCT chem_id) AS partners
        FROM ({sql.select_links()}) GROUP BY ALL)
    SELECT compound_set, count(*) AS compounds,
           count(*) FILTER (match_type = 'exact') AS exact_total,
           count(*) FILTER (match_type = 'no_stereo') AS no_stereo_total,
           count(*) FILTER (match_type IS NULL) AS unmatched_total,
           count(*) FILTER (partners > 1) AS ambiguous_total,
           count(match_type) / count(*) AS linked_share
    FROM (SELECT DISTINCT compound_set, compound_id FROM house_compounds WHERE compound_id NOTNULL)
    LEFT JOIN tiers USING (compound_id) GROUP BY compound_set"""


def compound_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in linked patent compounds for each pair of compound sets."""
    return link_reports.set_overlaps(*_read_compounds_and_store(spark, data_dir))


SET_OVERLAPS_SQL = f"""
    WITH reach AS (
        SELECT *, count(*) OVER (PARTITION BY compound_set) AS size
        FROM (SELECT DISTINCT compound_set, chem_id FROM ({sql.select_links()})))
    SELECT a.compound_set AS set_a, b.compound_set AS set_b, count(*) AS shared_total,
           count(*) / (min(a.size) + min(b.size) - count(*)) AS jaccard
    FROM reach a JOIN reach b USING (chem_id) WHERE a.compound_set < b.compound_set GROUP BY ALL"""


def link_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that loading all daily rows would create, remove or move between tiers."""
    accepted_rows = filter_accepted_rows(read_table(spark, data_dir, "daily_rows"))
    batch = keep_first(
        accepted_rows, [KEY], ["file_path", "line_no"], [KEY, "std_inchi"]
    )
    return link_reports.link_changes(*_read_compounds_and_store(spark, data_dir), batch)


LINK_CHANGES_SQL = f"""
    WITH batch AS ({sql.select_first_per_compound(sql.select_accepted_rows("daily_rows"), "file_path, line_no")}),
    loaded AS ({sql.upsert_batch()}),
    old AS (SELECT DISTINCT compound_id, chem_id, match_type FROM ({sql.select_links()})),
    new AS (SELECT DISTINCT compound_id, chem_id, match_type FROM ({sql.select_links("loaded")}))
    SELECT compound_id, chem_id, old.match_type AS match_before, new.match_type AS match_after
    FROM old FULL JOIN new USING (compound_id, chem_id)
    WHERE compound_id IS NOT NULL AND match_before IS DISTINCT FROM match_after"""


def link_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update and return the history of link additions, tier changes and removals in ``target``."""
    history = VersionedTable(spark, target or make_output_path(spark, "link-history"))
    feed_tables = read_tables(spark, data_dir, "feed_files", "daily_rows")
    return history.read(
        update_link_history(
            history, *_read_compounds_and_store(spark, data_dir), *feed_tables
        )
    )


# Recomputes all links after each daily load, then groups consecutive loads into validity periods
# (gaps and islands).
LINK_PERIODS_SQL = f"""
    WITH {DAILY_DEDUP_CTE},
    days AS (
        SELECT feed_date, row_number() OVER (ORDER BY feed_date NULLS FIRST) AS step
        FROM (SELECT feed_date FROM day_winners UNION SELECT NULL)),
    versions AS (
        SELECT chem_id, std_inchi, 1 AS since FROM structures
        UNION ALL
        SELECT chem_id, std_inchi, step FROM day_winners JOIN days USING (feed_date)),
    stores AS (
        SELECT step, chem_id, nullif(arg_max_null(std_inchi, since), '') AS std_inchi
        FROM versions JOIN days ON since <= step GROUP BY step, chem_id),
    asked AS (
        SELECT compound_id, inchi, 'exact' AS match_type FROM house_compounds
        UNION SELECT compound_id, {sql.strip_stereo("inchi")}, 'no_stereo' FROM house_compounds),
    links AS (
        SELECT step, compound_id, chem_id, match_type FROM asked JOIN stores ON std_inchi = inchi
        WHERE compound_id IS NOT NULL
        QUALIFY match_type = min(match_type) OVER (PARTITION BY step, compound_id)),
    runs AS (
        SELECT compound_id, chem_id, match_type, min(step) AS first, max(step) + 1 AS past
        FROM (SELECT *, step - row_number() OVER (
                  PARTITION BY compound_id, chem_id, match_type ORDER BY step) AS run FROM links)
        GROUP BY compound_id, chem_id, match_type, run)
    SELECT compound_id, chem_id, match_type, a.feed_date AS valid_from, b.feed_date AS valid_to
    FROM runs JOIN days a ON a.step = first LEFT JOIN days b ON b.step = past"""


def first_patent_sighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each in-house structure's first occurrence, first patent and citing patent count."""
    tables = read_tables(
        spark, data_dir, "house_compounds", "archive_rows", "daily_rows"
    )
    return sightings.find_first_occurrences(*tables)


FIRST_OCCURRENCES_SQL = r"""
    WITH sightings AS (
        SELECT *, try_cast(regexp_extract(file_path, '^(?:back|front)file/(\d{4})', 1) AS INT) AS y
        FROM (SELECT *, 1 AS turn FROM archive_rows UNION ALL SELECT *, 2 FROM daily_rows)
        WHERE y IS NOT NULL AND std_inchi <> ''),
    firsts AS (
        SELECT std_inchi AS inchi, y AS first_year, file_path AS first_path,
               patent_no AS first_patent, count(DISTINCT patent_no) OVER same AS patent_total
        FROM sightings WINDOW same AS (PARTITION BY std_inchi)
        QUALIFY row_number() OVER (same ORDER BY y, file_path, line_no, turn) = 1)
    SELECT DISTINCT compound_id, inchi, first_year, first_path, first_patent, patent_total
    FROM house_compounds JOIN firsts USING (inchi) WHERE compound_id IS NOT NULL"""


def novelty_at_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each in-house compound was already in a patent when it was registered."""
    compounds = read_table(spark, data_dir, "house_compounds")
    return sightings.novelty_at_registration(
        compounds, read_delivered_rows(spark, data_dir)
    )


_DELIVERED_ON = rf"""coalesce(
    {sql.parse_directory_date("regexp_extract(file_path, '^(.{20})/', 1)")},
    make_date(try_cast(regexp_extract(file_path, '^(?:back|front)file/(\d{{4}})', 1) AS INT), 1, 1)
)"""


def _build_novelty_sql(published_on_expr: str) -> str:
    return f"""
        WITH shown AS (
            SELECT DISTINCT std_inchi, {published_on_expr} AS shown_on
            FROM {sql.DELIVERED_ROWS} delivered WHERE std_inchi <> '')
        SELECT compound_id, {sql.to_utc_date("min(registered_at)")} AS registered_on,
               min(shown_on) AS published_on,
               CASE WHEN count(std_inchi) = 0 THEN 'unpublished'
                    WHEN registered_on IS NULL THEN 'undated'
                    WHEN published_on <= registered_on THEN 'known'
                    WHEN count(shown_on) < count(std_inchi) THEN 'seen_undated'
                    ELSE 'published_later' END AS novelty
        FROM house_compounds LEFT JOIN shown ON std_inchi = inchi
        WHERE compound_id IS NOT NULL GROUP BY compound_id"""


NOVELTY_SQL = _build_novelty_sql(_DELIVERED_ON)


def novelty_by_patent_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report novelty at registration using the publication dates of the citing patents."""
    compounds, patent_dates = read_tables(
        spark, data_dir, "house_compounds", "patent_dates"
    )
    delivered_rows = read_delivered_rows(spark, data_dir)
    return sightings.novelty_by_patent_date(compounds, delivered_rows, patent_dates)


PATENT_DATED_NOVELTY_SQL = _build_novelty_sql(f"""least({_DELIVERED_ON}, (
    SELECT min(published_on) FROM patent_dates
    WHERE nullif(upper({_trim_sql("patent_no")}), '')
        = upper({_trim_sql("delivered.patent_no")})))""")


def patents_citing_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patents citing each compound set, with the share of their structures in that set."""
    compounds = read_table(spark, data_dir, "house_compounds")
    return sightings.find_citing_patents(
        compounds, read_delivered_rows(spark, data_dir)
    )


CITING_PATENTS_SQL = f"""
    WITH cited AS (
        SELECT DISTINCT patent_no, std_inchi,
               count(DISTINCT std_inchi) OVER (PARTITION BY patent_no) AS patent_structures
        FROM {sql.DELIVERED_ROWS} WHERE patent_no <> '' AND std_inchi <> '')
    SELECT patent_no, compound_set, count(DISTINCT inchi) AS shared_structures, patent_structures,
           shared_structures / patent_structures AS patent_share
    FROM cited JOIN (SELECT DISTINCT compound_set, inchi FROM house_compounds) ON inchi = std_inchi
    WHERE compound_set IS NOT NULL GROUP BY patent_no, compound_set, patent_structures"""
