WITH rules AS (
    SELECT site, user_id, group_id, if(workbook_id IS NULL, 'project', 'workbook') AS object_type,
           coalesce(workbook_id, project_id) AS object_id, capability, lower(permission) = 'allow' AS allows
    FROM current_permissions
    WHERE capability IS NOT NULL AND lower(permission) IN ('allow', 'deny') AND object_id IS NOT NULL
), applying AS (
    SELECT rules.site, coalesce(rules.user_id, member.user_id) AS user_id, object_type, object_id, capability, allows,
           rules.user_id IS NOT NULL AS direct
    FROM rules
    LEFT JOIN current_group_users AS member ON member.site = rules.site AND member.group_id = rules.group_id
)
SELECT site, user_id, object_type, object_id, capability,
       coalesce(bool_and(allows) FILTER (direct), bool_and(allows)) AS allowed,
       if(bool_or(direct), 'user', 'group') AS decided_by
FROM applying
WHERE user_id IS NOT NULL
GROUP BY ALL
