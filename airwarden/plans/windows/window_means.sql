-- Uses: archive_means
SELECT window_start, window_end, n_readings, t_avg, h_avg FROM archive_means
