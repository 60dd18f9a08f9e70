SELECT id, luid, name, email, site_role, in_utc(last_login_at) AS last_login_at, site AS siteLuid,
       hour_of(newest) AS snapshot_time
FROM (SELECT *, max(date_tuple(path)) OVER () AS newest FROM current_users)
