SELECT job_luid,
       max(as_text(record, 'objOwnerName')) FILTER (event_type = 'background_job') AS item_owner_name,
       max(as_text(record, 'objRepositoryUrl')) AS item_content_url,
       max(as_text(record, 'projectLuid')) FILTER (event_type = 'background_job') AS project_luid,
       max(as_text(record, 'projectOwnerLuid')) FILTER (event_type = 'background_job') AS project_owner_luid
FROM job_records
WHERE job_luid IS NOT NULL
GROUP BY job_luid
