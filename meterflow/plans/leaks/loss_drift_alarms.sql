WITH RECURSIVE shares AS MATERIALIZED (
    SELECT *, median(loss_share) OVER (PARTITION BY site_id, utility) AS usual,
           row_number() OVER (PARTITION BY site_id, utility ORDER BY day) AS place
    FROM (SELECT site_id, utility, day, least(1, greatest(0, 1 - used / metered)) AS loss_share FROM daily_losses)
), scores AS (
    SELECT *, greatest(0, loss_share - usual - 0.05) AS score FROM shares WHERE place = 1
    UNION ALL
    SELECT n.*, greatest(0, if(p.score > 0.500001, 0, p.score) + n.loss_share - n.usual - 0.05)
    FROM scores p JOIN shares n ON n.site_id = p.site_id AND n.utility = p.utility AND n.place = p.place + 1
)
SELECT site_id, utility, day, loss_share, score, score > 0.500001 AS alarm FROM scores
