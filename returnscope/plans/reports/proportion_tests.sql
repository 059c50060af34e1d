-- The two-proportion test for each row of the caller's table `counts` (n1, x1, n2, x2).
-- The normal tail is a power series near the centre and a continued fraction further out.
WITH rates AS (
    SELECT *, x1 / nullif(n1, 0) AS p1, x2 / nullif(n2, 0) AS p2, p1 - p2 AS diff_proportions,
        (x1 + x2) / (n1 + n2) AS pooled,
        diff_proportions / nullif(sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2)), 0)
            AS z_statistic,
        abs(z_statistic) AS z,
        1.959963984540054 * sqrt(p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2) AS margin
    FROM counts
),
tails AS (
    SELECT *, sqrt(2 / pi()) * exp(-z * z / 2) AS density,
        CASE WHEN z < 3 THEN 1 - density * z * list_reduce(
                range(200, 0, -1)::DOUBLE[], lambda rest, k: 1 + rest * z * z / (2 * k + 1))
            ELSE density / list_reduce(range(200, 0, -1)::DOUBLE[], lambda rest, k: z + k / rest)
        END AS tail
    FROM rates
)
SELECT * EXCLUDE (pooled, z, margin, density, tail),
    if(tail < 1e-300, 0, tail) AS p_value,
    diff_proportions - margin AS ci_low,
    diff_proportions + margin AS ci_high,
    if(p1 IS NOT NULL AND p2 = 0, 'infinity'::DOUBLE, p1 / p2) AS risk_ratio,
    coalesce(tail < 0.05, false) AS significant
FROM tails
