"""DuckDB statements stating what the social and feature-point jobs return."""

_EDGES = """e AS (SELECT DISTINCT user_id AS u, f FROM friend_lists, unnest(friends) AS t(f) WHERE f IS NOT NULL)"""

COMMON_FRIENDS_SQL = f"""
WITH {_EDGES}
SELECT a.u AS user_a, b.u AS user_b, list(a.f ORDER BY a.f) AS friends
FROM e a JOIN e b ON a.f = b.f AND a.u < b.u GROUP BY a.u, b.u
"""

FRIEND_PAIR_OWNERS_SQL = f"""
WITH {_EDGES}
SELECT x.f AS friend_x, y.f AS friend_y, list(x.u ORDER BY x.u) AS users
FROM e x JOIN e y ON x.u = y.u AND x.f < y.f GROUP BY x.f, y.f
"""

SMALL_FRIEND_LISTS_FLAT_SQL = """
SELECT user_id, CAST(i AS INTEGER) AS pos, friends[i] AS friend_id
FROM friend_lists, range(1, len(friends) + 1) AS r(i)
WHERE friends IS NOT NULL AND len(friends) <= 3
"""

LABEL_WEIGHTED_AVG_SQL = """
SELECT label, CASE WHEN sum(f2) <> 0 THEN CAST(trunc(sum(CAST(f1 AS BIGINT) * f2) / sum(f2)) AS BIGINT) END AS wavg
FROM sample_points WHERE label IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL GROUP BY label
"""

LABEL_TOP2_VALUES_SQL = """
SELECT label, CAST(rank AS INTEGER) AS rank, f1 FROM (
  SELECT label, f1, row_number() OVER (PARTITION BY label ORDER BY f1 DESC, point_id) AS rank
  FROM sample_points WHERE label IS NOT NULL AND f1 IS NOT NULL) WHERE rank <= 2
"""

FRIEND_CASCADE_DELETE_SQL = """
WITH t AS (SELECT user_id FROM members WHERE gender = 'unknown'),
h AS (SELECT friends[1] AS user_id FROM friend_lists WHERE user_id IN (SELECT user_id FROM t) AND len(friends) >= 1),
d AS (SELECT user_id FROM t UNION SELECT user_id FROM h WHERE user_id IS NOT NULL)
SELECT user_id FROM members WHERE user_id NOT IN (SELECT user_id FROM d)
"""

NEAREST_LABEL_SQL = """
WITH s AS (SELECT * FROM sample_points WHERE label IS NOT NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL),
q AS (SELECT * FROM sample_points WHERE label IS NULL AND f1 IS NOT NULL AND f2 IS NOT NULL AND f3 IS NOT NULL),
d AS (SELECT q.point_id, s.label, s.point_id AS nearest_id,
        CAST((q.f1 - s.f1) * (q.f1 - s.f1) + (q.f2 - s.f2) * (q.f2 - s.f2) + (q.f3 - s.f3) * (q.f3 - s.f3) AS BIGINT) AS dist
      FROM q, s)
SELECT point_id, label, nearest_id, dist FROM (
  SELECT *, row_number() OVER (PARTITION BY point_id ORDER BY dist, nearest_id) AS rn FROM d) WHERE rn = 1
"""
