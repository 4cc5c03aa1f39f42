-- Uses: topic_means
SELECT window_start, window_end, n_readings, t_avg, h_avg, last_appended_at FROM topic_means
