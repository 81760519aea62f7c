-- Raw deal rows per closed-won flag value, NULL kept.
SELECT rtrim(hs_is_closed_won) AS hs_is_closed_won, count(*) AS cnt FROM raw_deals GROUP BY rtrim(hs_is_closed_won)
