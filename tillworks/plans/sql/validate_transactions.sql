SELECT message_id, reject_reason FROM messages
