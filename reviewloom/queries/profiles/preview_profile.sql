SELECT measure, label, count(*) AS pairs,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY measure) AS share_pct
FROM (SELECT unnest(['type', 'skin_type', 'budget']) AS measure,
             unnest([type, skin_type, budget]) AS label
      FROM preview_export)
WHERE label IS NOT NULL
GROUP BY measure, label
