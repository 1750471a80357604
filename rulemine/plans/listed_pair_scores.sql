-- Continues corpus_weights.sql: both pair lists parsed and normalised, then
-- every distinct listed pair scored under the additive and the PMI
-- weighting, as plain DuckDB SQL.
,
pair_rows AS (
    SELECT pair_id, CASE WHEN list_name = 'positive.tsv' THEN 'positive' ELSE 'negative' END AS label, value,
           CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS v
    FROM pair_lists
),
pair_checked AS (
    SELECT pair_id, label, value, string_split(v, chr(9)) AS f,
           CASE WHEN v = '' THEN 'empty'
                WHEN len(string_split(v, chr(9))) < 2 THEN 'no_tab'
                WHEN contains(v, ',') THEN 'comma' END AS status
    FROM pair_rows
),
normalized AS (
    SELECT pair_id, label,
           CASE WHEN starts_with(f[1], 'Y') THEN 'X' || f[1][2:length(f[1]) - 1] || 'Y' ELSE f[1] END AS path1,
           CASE WHEN starts_with(f[2], 'Y') THEN 'X' || f[2][2:length(f[2]) - 1] || 'Y' ELSE f[2] END AS path2,
           starts_with(f[1], 'Y') <> starts_with(f[2], 'Y') AS inverted,
           CASE WHEN starts_with(f[1], 'Y') AND NOT starts_with(f[2], 'Y') THEN 1
                WHEN starts_with(f[2], 'Y') AND NOT starts_with(f[1], 'Y') THEN 2 ELSE 0 END AS reversed
    FROM pair_checked WHERE status IS NULL
),
units AS (
    SELECT DISTINCT path1, path2 FROM normalized WHERE path1 <> path2
),
-- Each unordered pair is scored once with its paths in byte order, and both
-- listed directions share that result.
canon AS (
    SELECT DISTINCT least(path1, path2) AS path1, greatest(path1, path2) AS path2 FROM units
),
shared AS (
    SELECT u.path1, u.path2, f1.side, f1.word, f1.weight AS weight1, f2.weight AS weight2
    FROM units u
    JOIN features f1 ON f1.path = u.path1
    JOIN features f2 ON f2.path = u.path2 AND f2.side = f1.side AND f2.word = f1.word
),
canon_shared AS (
    SELECT u.path1, u.path2, f1.side, f1.weight AS weight1, f2.weight AS weight2
    FROM canon u
    JOIN features f1 ON f1.path = u.path1
    JOIN features f2 ON f2.path = u.path2 AND f2.side = f1.side AND f2.word = f1.word
),
sims AS (
    SELECT u.path1, u.path2,
           coalesce(n.num_x, 0.0) / nullif(coalesce(t1.total_x, 0.0) + coalesce(t2.total_x, 0.0), 0.0) AS sim_x,
           coalesce(n.num_y, 0.0) / nullif(coalesce(t1.total_y, 0.0) + coalesce(t2.total_y, 0.0), 0.0) AS sim_y
    FROM canon u
    LEFT JOIN (SELECT path1, path2, sum(weight1 + weight2) FILTER (WHERE side = 'X') AS num_x,
                      sum(weight1 + weight2) FILTER (WHERE side = 'Y') AS num_y
               FROM canon_shared GROUP BY path1, path2) n ON n.path1 = u.path1 AND n.path2 = u.path2
    LEFT JOIN totals t1 ON t1.path = u.path1
    LEFT JOIN totals t2 ON t2.path = u.path2
),
scored AS (
    SELECT u.path1, u.path2, c.sim_x, c.sim_y, CASE WHEN c.sim_x * c.sim_y >= 0 THEN sqrt(c.sim_x * c.sim_y) END AS score
    FROM units u JOIN sims c ON c.path1 = least(u.path1, u.path2) AND c.path2 = greatest(u.path1, u.path2)
),
pmi_totals AS (
    SELECT path, coalesce(sum(weight) FILTER (WHERE side = 'X'), 0.0) AS total_x,
           coalesce(sum(weight) FILTER (WHERE side = 'Y'), 0.0) AS total_y
    FROM pmi_features GROUP BY path
),
pmi_sims AS (
    SELECT u.path1, u.path2,
           coalesce(n.num_x, 0.0) / nullif(coalesce(t1.total_x, 0.0) + coalesce(t2.total_x, 0.0), 0.0) AS sim_x,
           coalesce(n.num_y, 0.0) / nullif(coalesce(t1.total_y, 0.0) + coalesce(t2.total_y, 0.0), 0.0) AS sim_y
    FROM canon u
    LEFT JOIN (SELECT u.path1, u.path2,
                      sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'X') AS num_x,
                      sum(f1.weight + f2.weight) FILTER (WHERE f1.side = 'Y') AS num_y
               FROM canon u
               JOIN pmi_features f1 ON f1.path = u.path1
               JOIN pmi_features f2 ON f2.path = u.path2 AND f2.side = f1.side AND f2.word = f1.word
               GROUP BY u.path1, u.path2) n ON n.path1 = u.path1 AND n.path2 = u.path2
    LEFT JOIN pmi_totals t1 ON t1.path = u.path1
    LEFT JOIN pmi_totals t2 ON t2.path = u.path2
),
pmi_scored AS (
    SELECT u.path1, u.path2, c.sim_x, c.sim_y, CASE WHEN c.sim_x * c.sim_y >= 0 THEN sqrt(c.sim_x * c.sim_y) END AS score
    FROM units u JOIN pmi_sims c ON c.path1 = least(u.path1, u.path2) AND c.path2 = greatest(u.path1, u.path2)
),
labelled AS (
    SELECT DISTINCT n.label, n.path1, n.path2 FROM normalized n WHERE n.path1 <> n.path2
),
eval_units AS (
    SELECT l.label, l.path1, l.path2, coalesce(s.score, 0.0) AS score, coalesce(p.score, 0.0) AS pmi_score
    FROM labelled l
    JOIN scored s ON s.path1 = l.path1 AND s.path2 = l.path2
    JOIN pmi_scored p ON p.path1 = l.path1 AND p.path2 = l.path2
),
final_scores AS (
    SELECT l.label, s.path1, s.path2, s.sim_x, s.sim_y, s.score
    FROM labelled l JOIN scored s ON s.path1 = l.path1 AND s.path2 = l.path2
    WHERE s.score IS NOT NULL AND NOT isnan(s.score) AND s.score <> 0
)
