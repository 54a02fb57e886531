"""DuckDB SQL queries that compute the expected results of the ``posts`` jobs."""

NEWEST_POSTS = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC, post_id DESC))::INT
           AS position,
       post_id, posted_at, title
FROM blog_posts
QUALIFY position <= 5
"""

POSTS_SINCE_2025 = """
SELECT user_id, post_id, posted_at, title, content
FROM blog_posts
WHERE posted_at >= TIMESTAMP '2025-01-01'
"""

POST_ID_TIMES = """
SELECT post_id, TIMESTAMP '1582-10-15' + to_microseconds(ticks // 10) AS id_time,
       id_time IS NOT DISTINCT FROM posted_at AS agrees
FROM (SELECT *, CASE WHEN try_cast(post_id AS UUID)::VARCHAR = lower(post_id) AND post_id[15] = '1'
                     THEN ('0x' || post_id[16:18] || post_id[10:13] || post_id[1:8])::BIGINT
                END AS ticks
      FROM blog_posts)
"""

TAG_TIMELINES = """
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY posted_at, post_id) AS position, post_id,
       user_id, posted_at, title
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM blog_posts)
"""

KEYWORD_MATCHES = (
    "SELECT post_id, user_id, title FROM blog_posts WHERE content LIKE '%Lantern%'"
)

NEAREST_POSTS = """
WITH usable AS (
    SELECT post_id, embedding::DOUBLE[] AS v, repeat([0.5, 0.1, 0.8, 0.2, 0.9]::DOUBLE[], 4) AS q
    FROM blog_posts
    WHERE len(embedding) = 20 AND len([x FOR x IN embedding IF isfinite(x)]) = 20
),
scores AS (
    SELECT 'cosine' AS metric, post_id, list_cosine_similarity(v, q) AS score
    FROM usable
    WHERE list_dot_product(v, v) > 0
    UNION ALL
    SELECT 'dot_product', post_id, list_dot_product(v, q) FROM usable
    UNION ALL
    SELECT 'euclidean', post_id, list_distance(v, q) FROM usable
)
SELECT metric,
       (row_number() OVER (
           PARTITION BY metric ORDER BY if(metric = 'euclidean', score, -score), post_id
       ))::INT AS position,
       post_id, score
FROM scores
QUALIFY position <= 3
"""

EXPORTED_POSTS = """
SELECT unnest(['orc', 'json', 'csv']) AS format, post_id, user_id, posted_at, title, content
FROM blog_posts
"""
