-- The rising value at a probability: the highest, over runs that start at or before it, of the
-- lowest YES rate that such a run has when it ends at or after it.
WITH sided AS (
    SELECT
        model, ticker,
        if(close_time < TIMESTAMPTZ '2025-01-01 00:00:00+00', 'train', 'test') AS split,
        label, prob
    FROM sound_forecasts JOIN eligible_markets USING (ticker)
    WHERE close_time IS NOT NULL
),
tally AS (
    SELECT
        model, prob, count(*) AS n, sum(label) AS n_yes,
        sum(count(*)) OVER rising AS n_so_far, sum(sum(label)) OVER rising AS yes_so_far
    FROM sided
    WHERE split = 'train'
    GROUP BY model, prob
    WINDOW rising AS (PARTITION BY model ORDER BY prob)
),
lowest_rates AS (
    SELECT
        ending.model, ending.prob,
        min(
            (ending.yes_so_far - starting.yes_so_far + starting.n_yes)
            / (ending.n_so_far - starting.n_so_far + starting.n)
        ) OVER (PARTITION BY ending.model, starting.prob ORDER BY ending.prob DESC) AS rate
    FROM tally starting
    JOIN tally ending ON ending.model = starting.model AND ending.prob >= starting.prob
),
fitted AS (SELECT model, prob, max(rate) AS rate FROM lowest_rates GROUP BY ALL)
SELECT
    s.*,
    CASE
        WHEN below.prob < above.prob
        THEN below.rate + (above.rate - below.rate) * (s.prob - below.prob) / (above.prob - below.prob)
        ELSE coalesce(below.rate, above.rate)
    END AS calibrated_prob
FROM sided s
ASOF LEFT JOIN fitted below ON below.model = s.model AND below.prob <= s.prob
ASOF LEFT JOIN fitted above ON above.model = s.model AND above.prob >= s.prob
