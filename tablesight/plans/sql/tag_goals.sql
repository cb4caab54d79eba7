-- Ordered analysis steps of each goal; eda first and summary last when absent.
WITH g AS (
  SELECT goal_id, lower(coalesce(goal, '')) AS t FROM goals
), found AS (
  SELECT goal_id, list_filter([
      CASE WHEN regexp_matches(t, 'trend|pattern|insight|distribution|correlation') THEN 'eda' END,
      CASE WHEN regexp_matches(t, 'visual|chart|graph|plot|top|compare|versus|vs|distribution|region|category') THEN 'charts' END,
      CASE WHEN regexp_matches(t, 'summary|report|insight|recommend|action|overview') THEN 'summary' END,
      CASE WHEN regexp_matches(t, 'question|how|why|what|which|does|is|can') THEN 'qa' END,
      CASE WHEN regexp_matches(t, 'top|metric|kpi|measure|growth|performance|revenue|sales') THEN 'kpi' END],
    lambda x: x IS NOT NULL) AS tags
  FROM g
), e AS (
  SELECT goal_id, CASE WHEN list_contains(tags, 'eda') THEN tags ELSE list_concat(['eda'], tags) END AS tags FROM found
)
SELECT goal_id, CASE WHEN list_contains(tags, 'summary') THEN tags ELSE list_concat(tags, ['summary']) END AS tags FROM e
