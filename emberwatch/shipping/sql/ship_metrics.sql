SELECT reading_id, d.ts, d.application_id, d.executor_id, d.host_name, kind, metric_key, item_no, action_line, d.document
FROM metric_documents d JOIN assemble_report USING (reading_id) JOIN metric_bulk_lines USING (reading_id)
