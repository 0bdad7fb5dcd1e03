-- Per agent of the later month, the share of delinquent loan-months that improve by then.
SELECT t.agent_id, a.agent_name, t.n AS delinquent_transitions, t.cured AS cured_transitions,
       ((20000 * t.cured::HUGEINT + t.n) // (2 * t.n::HUGEINT))::DOUBLE / 100 AS cure_rate_pct
FROM (
    SELECT agent_id, count(*) AS n, count(*) FILTER (WHERE current_rank < prior_rank) AS cured
    FROM transitions WHERE prior_rank >= 2 GROUP BY agent_id
) t JOIN (SELECT agent_id, max(agent_name) AS agent_name FROM staged_history GROUP BY agent_id) a
  ON t.agent_id IS NOT DISTINCT FROM a.agent_id
