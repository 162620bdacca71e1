SELECT * FROM event_documents WHERE event_key = 'taskStart'
