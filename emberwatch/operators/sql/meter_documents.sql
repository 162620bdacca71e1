SELECT * FROM metric_documents WHERE kind = 'meter'
