WITH facts AS (
    SELECT job_luid, record, as_text(record, 'jobType') AS job_type,
           string_split(replace(as_text(record, 'args'), '[', ''), ',') AS arguments,
           job_type IN ('CreateExtracts', 'EncryptExtracts', 'EnqueueDataAlerts', 'MaterializeViews', 'RefreshExtracts')
               AS is_extract
    FROM job_records
    WHERE job_luid IS NOT NULL
)
SELECT job_luid, max(lower(as_text(record, 'objLuid'))) AS item_luid,
       max(coalesce(as_text(record, 'objName'), CASE WHEN is_extract THEN arguments[3]
           WHEN job_type = 'ExtractServiceFullRefreshExtractTask' THEN arguments[2] END)) AS item_name,
       max(CASE lower(coalesce(as_text(record, 'objType'), if(is_extract, arguments[1], NULL)))
           WHEN 'datasource' THEN 'Datasource' WHEN 'flow' THEN 'Flow' WHEN 'workbook' THEN 'Workbook'
           WHEN 'publishedconnection' THEN 'PublishedConnection'
           ELSE if(mentions(job_type, 'flow'), 'Flow', NULL) END) AS item_type,
       max(as_text(record, 'objOwnerLuid')) AS owner_luid, max(as_text(record, 'projectName')) AS project_name
FROM facts
GROUP BY job_luid
