SELECT measure, label,
       CASE WHEN measure <> 'skin_type' OR label = '' THEN label
            ELSE regexp_extract_all(replace(label, '_', ' '), '\pL+|\PL+')
                .list_transform(lambda run: upper(run[1]) || lower(run[2:]))
                .list_aggregate('string_agg', '') END AS display,
       pairs, share_pct
FROM label_counts
WHERE origin = 'stored'
