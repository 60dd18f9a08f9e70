SELECT id AS siteLuid, as_text(item, 'tenantId') AS tenantId, as_text(item, 'name') AS name,
       as_text(item, 'contentUrl') AS contentUrl,
       json_extract_string(json_normalize(field(item, 'instance')), '$') AS instance,
       as_integer(item, 'creatorCapacity') AS creatorCapacity, as_integer(item, 'explorerCapacity') AS explorerCapacity,
       as_integer(item, 'viewerCapacity') AS viewerCapacity, as_text(item, 'location') AS location,
       as_integer(item, 'storageQuota') AS storageQuota, as_integer(item, 'storageUsed') AS storageUsed,
       as_text(item, 'status') AS status, as_text(item, 'createDateTime') AS createDateTime,
       as_text(item, 'lastUpdateDateTime') AS lastUpdateDateTime,
       as_text(item, 'suspendedDateTime') AS suspendedDateTime,
       json_extract_string(json_normalize(field(item, 'labels')), '$') AS labels
FROM site_items
