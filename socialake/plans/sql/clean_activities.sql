-- Activities with a title and a schedule not after the cut-off.
SELECT * FROM activities
WHERE title IS NOT NULL AND scheduled_at IS NOT NULL AND scheduled_at <= TIMESTAMPTZ '2024-05-01 00:00:00+00'
