SELECT path, id, name, revision::BIGINT AS revision, load_score::DOUBLE AS load_score, in_utc(updated_at) AS updated_at,
       created_on::TIMESTAMP AS created_on, quota_share::VARCHAR AS quota_share, to_json(tags)::VARCHAR AS tags,
       json_strip_nulls(to_json(extract_info))::VARCHAR AS extract_info
FROM snap_workbooks
