SELECT id, description, created_at, finished_at, is_finished, creator_id, list_id FROM app_todos
