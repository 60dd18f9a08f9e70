SELECT as_time(record, 'eventTime') AS eventTime,
       as_time(record, 'eventProcessedTime') AS eventProcessedTime,
       event_type AS eventType,
       as_integer(record, 'actorUserId') AS actorUserId,
       as_text(record, 'actorUserLuid') AS actorUserLuid,
       as_text(record, 'eventOutcome') AS eventOutcome,
       as_text(record, 'eventOutcomeReason') AS eventOutcomeReason,
       as_integer(record, 'initiatingUserId') AS initiatingUserId,
       as_text(record, 'initiatingUserLuid') AS initiatingUserLuid,
       as_text(record, 'licensingRoleName') AS licensingRoleName,
       as_text(record, 'siteLuid') AS siteLuid,
       as_integer(record, 'siteRoleId') AS siteRoleId,
       as_integer(record, 'systemAdminLevel') AS systemAdminLevel,
       as_integer(record, 'duration') AS duration,
       as_text(record, 'endpointName') AS endpointName,
       as_text(record, 'ipAddress') AS ipAddress,
       as_text(record, 'method') AS method,
       as_text(record, 'referrer') AS referrer,
       as_text(record, 'requestId') AS requestId,
       as_text(record, 'requestUri') AS requestUri,
       as_text(record, 'sessionId') AS sessionId,
       as_text(record, 'siteName') AS siteName,
       as_text(record, 'siteUri') AS siteUri,
       as_text(record, 'userAgent') AS userAgent,
       as_text(record, 'viewLuid') AS viewLuid,
       as_text(record, 'viewName') AS viewName,
       as_text(record, 'viewRepoUrl') AS viewRepoUrl,
       as_text(record, 'vizSessionId') AS vizSessionId,
       as_text(record, 'workbookLuid') AS workbookLuid,
       as_text(record, 'workbookName') AS workbookName,
       as_integer(record, 'workbookRevision') AS workbookRevision
FROM records
WHERE event_type = 'view_http_request' AND contains(file_name(path), '.')
