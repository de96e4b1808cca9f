"""Reference SQL for the upstream-table jobs, in DuckDB's dialect."""

from __future__ import annotations

SOURCE_COLUMNS = (
    '"index", unique_id, title, description, poster_name, follower_count, tag_list, '
    "is_image_or_video, image_src, downloaded, save_location, category"
)

READ_SOURCE_TABLE = f"SELECT {SOURCE_COLUMNS} FROM pin_source"

FETCH_SOURCE_ROW_AT_OFFSET = f"""SELECT {SOURCE_COLUMNS} FROM pin_source
QUALIFY row_number() OVER (ORDER BY "index") - 1 = (SELECT count(*) // 2 FROM pin_source)"""

SOURCE_DUPLICATE_CONTENT = """SELECT unique_id, count(*) AS "rows", list_sort(list("index")) AS indexes,
  count(DISTINCT (unique_id, title, description, poster_name, follower_count, tag_list,
                  is_image_or_video, image_src, downloaded, save_location, category)) = 1 AS same_content
FROM pin_source WHERE unique_id IS NOT NULL
GROUP BY unique_id HAVING count(*) >= 2"""

# Job name -> reference SQL.
UPSTREAM_SQL = {
    "read_source_table": READ_SOURCE_TABLE,
    "fetch_source_row_at_offset": FETCH_SOURCE_ROW_AT_OFFSET,
    "source_duplicate_content": SOURCE_DUPLICATE_CONTENT,
}
