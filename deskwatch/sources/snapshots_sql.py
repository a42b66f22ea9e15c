"""DuckDB SQL equivalent of ``snapshot_column_places``. Assumes no header name contains a comma."""

from deskwatch.sources.snapshots import SNAPSHOT_HEADERS

_COLUMN_POSITIONS = ", ".join(
    f"list_position(titles, '{header}') - 1 AS {name}_place"
    for name, header in SNAPSHOT_HEADERS.items()
)

COLUMN_POSITIONS_SQL = rf"""
WITH headers AS (
    SELECT file_path AS file_name,
           regexp_extract(nullif(decode(content), ''), '[^\r\n\x{{FEFF}}]+')
               .replace('"', '').string_split(',') AS titles,
           {list(SNAPSHOT_HEADERS.values())}
               .list_filter(lambda title: title NOT IN titles).array_to_string(',') AS absent
    FROM attachment_files WHERE file_path LIKE '%.csv'
)
SELECT file_name,
       CASE WHEN titles IS NULL THEN 'unreadable' WHEN absent > '' THEN 'missing_columns'
            ELSE 'ok' END AS status,
       nullif(absent, '') AS missing_columns, {_COLUMN_POSITIONS}
FROM headers
"""
