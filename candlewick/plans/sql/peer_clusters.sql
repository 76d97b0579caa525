WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS ticker, unnest([ticker_b, ticker_a]) AS partner
    FROM ($correlated_peers)
),
reached AS (
    SELECT ticker, ticker AS target FROM links
    UNION
    SELECT reached.ticker, partner FROM reached JOIN links ON links.ticker = target
)
SELECT ticker, min(target) AS cluster_ticker, count(*) AS cluster_size, link_count
FROM reached JOIN (SELECT ticker, count(*) AS link_count FROM links GROUP BY ticker) USING (ticker)
GROUP BY ticker, link_count
