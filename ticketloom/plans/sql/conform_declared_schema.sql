SELECT jira_ticket_id, date, completed, num_slack_messages, num_hours, engineer,
    ticket_description,
    kpis::STRUCT(initiative VARCHAR, new_revenue FLOAT)[] AS kpis,
    [MAP {e.repo: TRY_CAST(e.lines AS INTEGER)} FOR e IN entries] AS lines_per_repo
FROM tickets
