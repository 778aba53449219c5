SELECT doc_id, message, event_ts, ingested_ts, codec, log_type, agent_host, CASE log_type WHEN 'access_log' THEN 'tomcat9-access-logs' WHEN 'application_log' THEN 'loganomalies' ELSE 'filebeat' END AS destination, CAST(ingested_ts AS DATE) AS ingest_date FROM shipped_docs
