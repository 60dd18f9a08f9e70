SELECT user_luid AS userLuid, as_text(item, 'email') AS email, as_text(item, 'userName') AS userName,
       as_text(item, 'displayName') AS displayName, as_text(item, 'tenantId') AS tenantId,
       as_text(item, 'userStatus') AS userStatus, as_text(item, 'maxSiteRole') AS maxSiteRole,
       as_text(item, 'tenantRoleName') AS tenantRoleName, as_integer(item, 'numberOfSiteRoles') AS numberOfSiteRoles,
       as_text(item, 'lastLoginTime') AS lastLoginTime, as_text(item, 'language') AS language,
       as_text(item, 'locale') AS locale,
       coalesce(json_extract_string(json_normalize(field(item, 'linkRoles')), '$'), '[]') AS linkRoles,
       site_luid AS siteLuid, site_role AS siteRole, idp_type AS idpType
FROM (
    FROM memberships
    UNION ALL BY NAME
    SELECT id AS user_luid, item FROM user_items WHERE coalesce(len(roles), 0) = 0
)
