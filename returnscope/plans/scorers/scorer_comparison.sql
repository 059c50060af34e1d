-- Every scorer's metrics on each split at threshold 0.5.
WITH flagged AS (SELECT *, score >= 0.5 AS is_flagged FROM score_log WHERE score IS NOT NULL)
SELECT * FROM ${score_metrics}
