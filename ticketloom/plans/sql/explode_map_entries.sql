SELECT record_id, repo, lines FROM entries
