SELECT record_id, raw.num_slack_messages AS raw_value, num_slack_messages FROM tickets
