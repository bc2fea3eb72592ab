SELECT message_id, timezone('UTC', broker_time) AS broker_time, value FROM traffic_messages
