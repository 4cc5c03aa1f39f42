-- Uses: topic_readings
SELECT topic, partition_id, record_offset, sensor_id, ts, temperature, humidity FROM topic_readings
