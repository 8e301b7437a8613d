SELECT row_no, id, CASE
    WHEN id IS NULL OR description IS NULL OR created_at IS NULL OR is_finished IS NULL
      OR creator_id IS NULL OR list_id IS NULL THEN 'null_value'
    WHEN length(description) > 255 THEN 'too_long'
    WHEN id IN (SELECT id FROM app_todos) OR row_no > min(row_no) OVER (PARTITION BY id) THEN 'duplicate'
    WHEN creator_id NOT IN (SELECT id FROM app_users) OR list_id NOT IN (SELECT id FROM app_lists) THEN 'no_parent'
    ELSE 'loaded'
END AS outcome
FROM staged_todos
