"""Queries over the shop database's change log, with the reference SQL of its copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import changes as ops
from shopstream.sources.tables import read_table


def order_status_waits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how long orders stay in each status before the next one."""
    return ops.order_status_waits(read_table(spark, data_dir, "shop_changes"))


# Changed rows of the shop database, each once, with their place in the log.
ELEMENTS_CTE = """
elements AS (
  SELECT *, CASE WHEN json_valid(image) AND json_type(image) = 'OBJECT' THEN json_extract_string(image, '$.id') END AS id
  FROM (SELECT DISTINCT change_id, table_name, op, executed_at, unnest(row_images) AS image,
               unnest(range(len(row_images))) AS pos
        FROM shop_changes WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name IS NOT NULL
          AND op IN ('INSERT', 'UPDATE', 'DELETE')))
"""

USER_HISTORY_SQL = f"""
WITH {ELEMENTS_CTE},
u AS (SELECT id, change_id, pos, op, executed_at, image ->> '$.login_name' AS login_name, image ->> '$.user_level' AS user_level,
        image ->> '$.birthday' AS birthday, image ->> '$.gender' AS gender
      FROM elements WHERE table_name = 'user_info' AND id IS NOT NULL),
marked AS (SELECT *, lag(op) OVER w IN ('INSERT', 'UPDATE')
             AND login_name IS NOT DISTINCT FROM lag(login_name) OVER w AND user_level IS NOT DISTINCT FROM lag(user_level) OVER w
             AND birthday IS NOT DISTINCT FROM lag(birthday) OVER w AND gender IS NOT DISTINCT FROM lag(gender) OVER w AS same
           FROM u WINDOW w AS (PARTITION BY id ORDER BY change_id, pos)),
turns AS (SELECT *, lead(executed_at) OVER (PARTITION BY id ORDER BY change_id, pos) AS valid_to
          FROM marked WHERE op = 'DELETE' OR NOT coalesce(same, false))
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY change_id, pos) AS INTEGER) AS version, login_name, user_level,
  birthday, gender, executed_at AS valid_from, valid_to
FROM turns WHERE op <> 'DELETE'
"""

MIRROR_SQL = f"""
WITH {ELEMENTS_CTE}
SELECT table_name, id, arg_max(image, (change_id, pos)) AS image, arg_max(executed_at, (change_id, pos)) AS changed_at,
  count(*) AS changes
FROM elements WHERE id IS NOT NULL GROUP BY 1, 2 HAVING arg_max(op, (change_id, pos)) <> 'DELETE'
"""

ORDER_STATUS_WAITS_SQL = f"""
WITH {ELEMENTS_CTE},
s AS (SELECT id, change_id, pos, executed_at, CASE WHEN op = 'DELETE' THEN 'deleted' ELSE image ->> '$.order_status' END AS status
      FROM elements WHERE table_name = 'order_info' AND id IS NOT NULL),
turns AS (SELECT * FROM s WHERE status IS NOT NULL
          QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY change_id, pos)),
stays AS (SELECT status AS from_status, lead(status) OVER w AS to_status,
            (epoch_us(coalesce(lead(executed_at) OVER w, (SELECT max(executed_at) FROM shop_changes))) - epoch_us(executed_at)) / 1e6 AS s
          FROM turns WINDOW w AS (PARTITION BY id ORDER BY change_id, pos))
SELECT from_status, to_status, count(*) AS stays, median(s) AS median_s FROM stays WHERE from_status <> 'deleted' GROUP BY 1, 2
"""
