SELECT message_id, processedtime, epoch_us(processedtime) - epoch_us(publish_time) AS wait_us
FROM sales
