-- The vocabulary of the statements beside this file, in DuckDB's dialect. They state what the jobs of
-- the same names return, in the plainest way and with no thought for speed. Times are UTC.

CREATE MACRO trimmed(_text) AS trim(_text, ' ' || chr(9) || chr(10) || chr(13));
CREATE MACRO mentions(_text, _words) AS regexp_matches(_text, _words, 'i');
CREATE MACRO first_filled(_first, _second) AS coalesce(nullif(_first, ''), nullif(_second, ''), '');
CREATE MACRO in_utc(_time) AS make_timestamp(epoch_us(_time));
CREATE MACRO iso_text(_time) AS coalesce(strftime(_time, '%Y-%m-%dT%H:%M:%SZ'), '');
CREATE MACRO whole_seconds(_time) AS epoch(date_trunc('second', _time))::BIGINT;

-- Paths.
CREATE MACRO cleaned(_path) AS rtrim(replace(_path, '\', '/'), '/');
CREATE MACRO pieces(_path) AS string_split(cleaned(_path), '/');
CREATE MACRO file_name(_path) AS list_last(pieces(_path));
CREATE MACRO is_unsafe(_path) AS starts_with(cleaned(_path), '/') OR list_contains(pieces(_path), '..');
CREATE MACRO segment(_path, _key) AS nullif(regexp_extract(cleaned(_path), '(?:^|/)' || _key || '=([^/]*)', 1), '');
CREATE MACRO file_type(_path) AS coalesce(segment(_path, 'eventType'), segment(_path, 'entityType'));
CREATE MACRO site_of(_path) AS coalesce(segment(_path, 'siteLuid'), '');
CREATE MACRO date_parts(_path) AS list_transform(
    [segment(_path, 'y'), segment(_path, 'm'), segment(_path, 'd'), segment(_path, 'h')], lambda p: coalesce(p, '0'));
CREATE MACRO date_tuple(_path) AS
    CASE WHEN regexp_full_match(array_to_string(date_parts(_path), '/'), '\d{1,9}/\d{1,9}/\d{1,9}/\d{1,9}')
         THEN date_parts(_path)::INTEGER[] ELSE [0, 0, 0, 0] END;
CREATE MACRO hour_of(_date) AS list_first(list_transform([_date], lambda t:
    CASE WHEN t[1] BETWEEN 1 AND 9999 AND t[4] < 24
         THEN try_cast(printf('%04d-%02d-%02d %02d:00:00', t[1], t[2], t[3], t[4]) AS TIMESTAMP) END));
CREATE MACRO folder_hour(_path) AS hour_of(date_tuple(_path));
CREATE MACRO piece_no(_path, _key) AS
    list_position(list_transform(pieces(_path), lambda p: starts_with(p, _key || '=')), true);
CREATE MACRO moved_before(_pieces, _at) AS
    CASE WHEN regexp_matches(array_to_string(_pieces[_at:_at + 4], '/'), '^y=.*/m=.*/d=.*/h=.*/(event|entity)Type=')
         THEN array_to_string(
             _pieces[1:_at - 1] || [_pieces[_at + 4]] || _pieces[_at:_at + 3] || _pieces[_at + 5:], '/') END;
CREATE MACRO type_first(_path) AS moved_before(pieces(_path), piece_no(_path, 'y'));

-- JSON. DuckDB lets NaN, Infinity and trailing commas pass, and of repeated keys it finds the first.
CREATE MACRO is_object(_text) AS starts_with(trimmed(_text), '{') AND json_valid(_text)
    AND NOT regexp_matches(regexp_replace(_text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]');
CREATE MACRO members(_json) AS
    {'names': list_reverse(json_keys(_json)), 'parts': list_reverse(json_extract(_json, '$.*'))};
CREATE MACRO field(_members, _key) AS
    list_extract(struct_extract(_members, 'parts'), list_position(struct_extract(_members, 'names'), _key));
CREATE MACRO objects(_json) AS list_filter(json_extract(_json, '$[*]'), lambda e: json_type(e) = 'OBJECT');

-- Readings of a field.
CREATE MACRO as_text(_members, _key) AS json_extract_string(field(_members, _key), '$');
CREATE MACRO integer_of(_type, _text) AS
    CASE WHEN _type = 'BOOLEAN' THEN (_text = 'true')::BIGINT
         WHEN _type = 'DOUBLE' THEN try_cast(trunc(try_cast(_text AS DOUBLE)) AS BIGINT)
         WHEN regexp_full_match(_text, '[+-]?\d+') THEN try_cast(_text AS BIGINT) END;
CREATE MACRO as_integer(_members, _key) AS
    integer_of(json_type(field(_members, _key)), trimmed(as_text(_members, _key)));
CREATE MACRO double_of(_type, _text) AS
    CASE WHEN _type = 'BOOLEAN' THEN (_text = 'true')::DOUBLE
         WHEN regexp_full_match(_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN try_cast(_text AS DOUBLE) END;
CREATE MACRO as_double(_members, _key) AS double_of(json_type(field(_members, _key)), trimmed(as_text(_members, _key)));
CREATE MACRO boolean_of(_type, _text) AS
    CASE WHEN _type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(_text AS DOUBLE) <> 0
         WHEN _text IN ('true', '1', 'yes') THEN true
         WHEN _text IN ('false', '0', 'no') THEN false END;
CREATE MACRO as_boolean(_members, _key) AS boolean_of(json_type(field(_members, _key)), lower(as_text(_members, _key)));
CREATE MACRO time_of(_text) AS
    CASE WHEN starts_with(_text, '0000') THEN NULL
         WHEN regexp_full_match(_text, '\d{4}-\d\d-\d\d') THEN try_cast(_text AS TIMESTAMP)
         WHEN regexp_full_match(_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
         THEN in_utc(try_cast(regexp_replace(_text, '([T ][\d:.]+)Z?$', '\1+00:00') AS TIMESTAMPTZ)) END;
CREATE MACRO as_time(_members, _key) AS time_of(trimmed(as_text(_members, _key)));

-- Log lines.
CREATE VIEW records AS
SELECT *, as_time(record, 'eventTime') AS event_time
FROM (
    SELECT path, line_no, site_luid, in_utc(delivered_at) AS delivered_at, trimmed(line) AS line,
           coalesce(file_type(path), '') AS event_type, members(CASE WHEN is_object(line) THEN line END) AS record
    FROM activity_lines
    WHERE is_object(line)
);

CREATE VIEW distinct_events AS
SELECT DISTINCT ON (event_type, site_luid, line) event_type, site_luid, event_time, record FROM records;

CREATE VIEW record_fields AS
SELECT path, line_no, delivered_at, event_type, field_name, first(part ORDER BY place) AS value
FROM (
    SELECT path, line_no, delivered_at, event_type, unnest(record.names) AS field_name, unnest(record.parts) AS part,
           generate_subscripts(record.names, 1) AS place
    FROM records
)
GROUP BY ALL;

CREATE VIEW job_records AS
SELECT *, nullif(lower(as_text(record, 'jobLuid')), '') AS job_luid, as_text(record, 'eventState') AS state
FROM records
WHERE event_type IN ('background_job', 'bridge_job');

CREATE VIEW job_events AS
SELECT *, event_time = max(event_time) OVER (PARTITION BY job_luid) AS is_last
FROM job_records
WHERE job_luid IS NOT NULL AND event_time IS NOT NULL;

-- The source's listing.
CREATE VIEW listed AS
SELECT dataset, site_luid, size_bytes, in_utc(delivered_at) AS delivered_at, cleaned(path) AS path,
       file_type(path) AS type_name, folder_hour(path) AS hour, is_unsafe(path) AS unsafe, type_first(path) AS moved
FROM source_listing;

CREATE VIEW listed_and_stored AS
SELECT listed.*, same.size_bytes AS same_bytes, other.size_bytes AS moved_bytes,
       coalesce(same.path, other.path) IS NOT NULL AS is_stored
FROM listed
LEFT JOIN stored_files AS same ON same.path = listed.path
LEFT JOIN stored_files AS other ON other.path = listed.moved;

CREATE VIEW log_files AS SELECT path, count(*) AS line_count FROM activity_lines GROUP BY path;

-- Each site's newest snapshot.
CREATE VIEW current_users AS
SELECT *, site_of(path) AS site FROM snap_users
QUALIFY rank() OVER (PARTITION BY site ORDER BY date_tuple(path) DESC) = 1;

CREATE VIEW current_workbooks AS
SELECT *, site_of(path) AS site FROM snap_workbooks
QUALIFY rank() OVER (PARTITION BY site ORDER BY date_tuple(path) DESC) = 1;

CREATE VIEW current_projects AS
SELECT *, site_of(path) AS site FROM snap_projects
QUALIFY rank() OVER (PARTITION BY site ORDER BY date_tuple(path) DESC) = 1;

CREATE VIEW current_group_users AS
SELECT *, site_of(path) AS site FROM snap_group_users
QUALIFY rank() OVER (PARTITION BY site ORDER BY date_tuple(path) DESC) = 1;

CREATE VIEW current_permissions AS
SELECT *, site_of(path) AS site FROM snap_permissions
QUALIFY rank() OVER (PARTITION BY site ORDER BY date_tuple(path) DESC) = 1;

CREATE VIEW project_nodes AS
SELECT site, id, max(parent_project_id) AS parent, coalesce(max(name), '') AS name
FROM current_projects
WHERE id IS NOT NULL
GROUP BY site, id;

-- Paged lists.
CREATE VIEW list_pages AS
SELECT entity, pulled, pulled = max(pulled) OVER (PARTITION BY entity) AS is_newest, is_object(body) AS readable,
       objects(field(members(CASE WHEN is_object(body) THEN body END), replace(entity, 'tenant_', ''))) AS items
FROM (
    SELECT regexp_extract(cleaned(path), '^reference/(tenant_sites|tenant_users)/', 1) AS entity,
           segment(path, 'pulled') AS pulled, body
    FROM reference_pages
)
WHERE entity <> '' AND pulled IS NOT NULL;

CREATE VIEW list_items AS
SELECT *, CASE WHEN entity = 'tenant_sites' THEN first_filled(as_text(item, 'siteUUID'), as_text(item, 'siteLuid'))
               ELSE first_filled(as_text(item, 'userId'), as_text(item, 'userLuid')) END AS id
FROM (
    SELECT entity, pulled, is_newest, members(element) AS item
    FROM (SELECT entity, pulled, is_newest, unnest(items) AS element FROM list_pages)
);

CREATE VIEW site_items AS
SELECT id, item, coalesce(as_text(item, 'suspendedDateTime'), '') = ''
           AND lower(trimmed(coalesce(as_text(item, 'status'), ''))) IN ('', 'active', 'unknown') AS is_active
FROM list_items
WHERE entity = 'tenant_sites' AND is_newest;

CREATE VIEW user_items AS
SELECT id, item, objects(field(item, 'siteRoles')) AS roles FROM list_items WHERE entity = 'tenant_users' AND is_newest;

CREATE VIEW memberships AS
SELECT id AS user_luid, item, first_filled(as_text(seat, 'siteId'), as_text(seat, 'siteLuid')) AS site_luid,
       as_text(seat, 'siteRole') AS site_role, as_text(seat, 'idpType') AS idp_type
FROM (SELECT id, item, members(element) AS seat FROM (SELECT id, item, unnest(roles) AS element FROM user_items));
