SELECT doc_id, log_type, CASE log_type WHEN 'access_log' THEN 'tomcat9-access-logs' WHEN 'application_log' THEN 'loganomalies' ELSE 'filebeat' END AS destination FROM shipped_docs
