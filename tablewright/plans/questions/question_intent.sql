WITH intents(priority, intent, keywords) AS (VALUES
    (0, 'filtering', []),
    (1, 'aggregation',
     ['total', 'sum', 'count', 'average', 'mean', 'aggregate', 'how many', 'how much', 'total number']),
    (2, 'comparison',
     ['compare', 'versus', 'vs', 'difference between', 'higher than', 'lower than', 'better than', 'worse than']),
    (3, 'trend', ['trend', 'over time', 'monthly', 'yearly', 'growth', 'change', 'increase', 'decrease', 'pattern']),
    (4, 'ranking', ['top', 'bottom', 'highest', 'lowest', 'best', 'worst', 'rank', 'ranking', 'order by']),
    (5, 'segmentation', ['group by', 'segment', 'category', 'type', 'breakdown'])
), counted AS (
    SELECT question_id, priority, intent, len([k FOR k IN keywords IF contains(text, k)])::INT AS hits
    FROM (SELECT *, unnest(range(6)) AS priority FROM {{question_texts}})
    JOIN intents USING (priority)
)
SELECT question_id, intent, hits
FROM counted
QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY hits DESC, priority) = 1
