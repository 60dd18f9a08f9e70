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
       as_text(record, 'eventState') AS eventState,
       as_integer(record, 'jobId') AS jobId,
       as_text(record, 'jobLuid') AS jobLuid,
       as_text(record, 'jobType') AS jobType,
       as_integer(record, 'duration') AS duration,
       as_text(record, 'notes') AS notes,
       as_text(record, 'objLuid') AS objLuid,
       as_text(record, 'objName') AS objName,
       as_text(record, 'objRepositoryUrl') AS objRepositoryUrl,
       as_text(record, 'objRevision') AS objRevision,
       as_text(record, 'objType') AS objType,
       as_text(record, 'siteName') AS siteName,
       as_text(background, 'args') AS args,
       as_time(background, 'eventInitiatedTime') AS eventInitiatedTime,
       as_boolean(background, 'isRunNow') AS isRunNow,
       as_text(background, 'objOwnerLuid') AS objOwnerLuid,
       as_text(background, 'objOwnerName') AS objOwnerName,
       as_integer(background, 'objSize') AS objSize,
       as_text(background, 'podName') AS podName,
       as_text(background, 'projectLuid') AS projectLuid,
       as_text(background, 'projectName') AS projectName,
       as_text(background, 'projectOwnerEmail') AS projectOwnerEmail,
       as_text(background, 'projectOwnerLuid') AS projectOwnerLuid,
       as_text(background, 'scheduleLuid') AS scheduleLuid,
       as_text(background, 'scheduleName') AS scheduleName,
       as_integer(background, 'taskId') AS taskId,
       as_text(background, 'taskLuid') AS taskLuid,
       as_integer(background, 'timeZone') AS timeZone,
       as_text(bridge, 'bridgeClientComputerName') AS bridgeClientComputerName,
       as_text(bridge, 'bridgeClientDeviceLuid') AS bridgeClientDeviceLuid,
       as_text(bridge, 'bridgeClientOwnerLuid') AS bridgeClientOwnerLuid,
       as_text(bridge, 'bridgeClientOwnerName') AS bridgeClientOwnerName,
       as_text(bridge, 'bridgeClientVersion') AS bridgeClientVersion,
       as_text(bridge, 'poolId') AS poolId,
       as_text(bridge, 'poolName') AS poolName
FROM (
    SELECT *, if(event_type = 'background_job', record, NULL) AS background,
           if(event_type = 'bridge_job', record, NULL) AS bridge
    FROM job_records
)
WHERE contains(file_name(path), '.')
