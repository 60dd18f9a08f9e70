SELECT event_time AS eventTime, as_text(record, 'siteLuid') AS siteLuid,
       as_text(record, 'actorUserLuid') AS actorUserLuid, as_text(item, 'luid') AS item_luid,
       as_text(grantee, 'type') AS grantee_type, as_text(grantee, 'luid') AS grantee_luid,
       as_text(given, 'capability') AS capability, as_boolean(given, 'allowed') AS allowed
FROM (
    SELECT *, members(field(record, 'item')) AS item, members(field(record, 'grant')) AS given,
           members(field(given, 'grantee')) AS grantee
    FROM records WHERE event_type = 'permission_change'
)
