SELECT engineer, max(num_slack_messages) AS max_messages
FROM tickets
WHERE engineer IS NOT NULL
GROUP BY 1
ORDER BY 1
