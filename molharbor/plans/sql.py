"""DuckDB SQL fragments shared by multiple queries."""

STRUCTURE_SELECT_LIST = "chem_id, smiles, std_inchi, std_inchikey"
ACCEPTED_PREDICATE = "chem_id IS NOT NULL AND coalesce(length(std_inchikey), 0) <= 27"
DELIVERED_ROWS = "(FROM archive_rows UNION ALL FROM daily_rows)"


def strip_stereo(inchi: str) -> str:
    return f"regexp_replace({inchi}, '(?s)/[bt].*', '')"


def directory(path: str) -> str:
    return f"regexp_extract({path}, '(?s)^(.*)/', 1)"


def parse_directory_date(dir_path: str) -> str:
    date_expr = rf"regexp_extract({dir_path}, '^frontfile/(\d{{4}}/\d\d/\d\d)$', 1)"
    return f"try_strptime({date_expr}, '%Y/%m/%d')::DATE"


def parse_feed_date(path: str) -> str:
    return parse_directory_date(directory(path))


def extract_archive_dir(path: str) -> str:
    return rf"nullif(regexp_extract({directory(path)}, '^backfile/(\d{{4}}(_[^/]*)?)$', 1), '')"


def to_utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def select_accepted_rows(table: str) -> str:
    """Build a subquery for a table's accepted rows, converting empty strings to null."""
    return f"""(
        SELECT * REPLACE (nullif(smiles, '') AS smiles, nullif(std_inchi, '') AS std_inchi,
                          nullif(std_inchikey, '') AS std_inchikey)
        FROM {table} WHERE {ACCEPTED_PREDICATE})"""


def select_first_per_compound(
    relation: str, order_by: str, predicate: str = "true"
) -> str:
    return f"""
        SELECT * FROM {relation} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY chem_id ORDER BY {order_by}) = 1"""


def upsert_batch(store_table: str = "structures", labels: str = "") -> str:
    """Build a query for the contents of ``store_table`` after upserting ``batch`` into it."""
    return f"""
        SELECT {STRUCTURE_SELECT_LIST}{labels and ", " + labels} FROM batch
        UNION ALL BY NAME
        SELECT {STRUCTURE_SELECT_LIST} FROM {store_table} WHERE chem_id NOT IN (SELECT chem_id FROM batch)"""


def select_links(store_table: str = "structures") -> str:
    """Build a query for exact and no-stereo fallback links, including each row's compound set."""
    return f"""
        SELECT compound_id, chem_id, 'exact' AS match_type, compound_set
        FROM house_compounds JOIN {store_table} ON std_inchi = inchi
        UNION ALL
        SELECT compound_id, chem_id, 'no_stereo', compound_set
        FROM house_compounds c JOIN {store_table} ON std_inchi = {strip_stereo("inchi")}
        WHERE NOT EXISTS (
            FROM house_compounds other JOIN {store_table} s ON s.std_inchi = other.inchi
            WHERE other.compound_id = c.compound_id)"""


# Defines `dated`, `manifest_lines`, `day_files` and `day_rows`. `day_rows` contains each accepted
# row once per feed date that selects its file.
DAILY_FEED_CTE = rf"""
    dated AS (
        SELECT *, {parse_feed_date("file_path")} AS feed_date FROM feed_files WHERE feed_date IS NOT NULL),
    manifests AS (
        SELECT feed_date, regexp_split_to_array(manifest_text, '\r?\n') AS lines
        FROM dated WHERE ends_with(file_path, '/newfiles.txt')),
    manifest_lines AS (
        SELECT feed_date, unnest(lines) AS line, generate_subscripts(lines, 1) AS entry_no
        FROM manifests),
    mentions AS (
        SELECT feed_date, file_path, entry_no, 'manifest' AS resolved_by
        FROM manifest_lines JOIN feed_files ON file_path = 'frontfile' || line
        WHERE contains(line, 'chemicals') AND NOT contains(line, 'supp')
        UNION ALL
        SELECT feed_date, file_path, 0, 'listing' FROM dated
        WHERE ends_with(file_path, '.chemicals.tsv.gz')
          AND feed_date NOT IN (SELECT feed_date FROM manifests)),
    day_files AS (
        SELECT feed_date, file_path, resolved_by, max(entry_no) AS last_entry_no,
               row_number() OVER (PARTITION BY feed_date ORDER BY min(entry_no), file_path)
                   AS file_seq
        FROM mentions GROUP BY feed_date, file_path, resolved_by),
    day_rows AS (FROM day_files JOIN {select_accepted_rows("daily_rows")} USING (file_path))"""

# Defines `archived` (the archive files) and `year_rows` (the accepted rows of archive data files).
ARCHIVE_CTE = f"""
    archived AS (
        SELECT file_path, {extract_archive_dir("file_path")} AS archive_dir,
               archive_dir[:4]::INT AS archive_year, ends_with(file_path, '.tsv.gz') AS is_data
        FROM feed_files WHERE archive_dir IS NOT NULL),
    year_rows AS (FROM archived JOIN {select_accepted_rows("archive_rows")} USING (file_path) WHERE is_data)"""


def build_daily_batch_cte(predicate: str = "true") -> str:
    """Build the ``batch`` CTE: each compound's earliest row in the selected days."""
    batch_sql = select_first_per_compound(
        "day_rows", "feed_date, file_seq, line_no", predicate
    )
    return f"{DAILY_FEED_CTE}, batch AS ({batch_sql})"


def build_archive_batch_cte(start_year: int, end_year: int) -> str:
    """Build the ``batch`` CTE: each compound's first row in its latest directory in the range."""
    predicate = f"archive_year BETWEEN {start_year} AND {end_year}"
    batch_sql = select_first_per_compound(
        "year_rows", "archive_dir DESC, file_path, line_no", predicate
    )
    return f"{ARCHIVE_CTE}, batch AS ({batch_sql})"
