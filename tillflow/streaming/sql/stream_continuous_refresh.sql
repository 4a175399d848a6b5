SELECT * FROM {scheduled_full_run}
