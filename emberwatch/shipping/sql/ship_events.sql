SELECT d.*, batch_no FROM event_documents d JOIN assign_bulk_batches USING (log_id, seq)
