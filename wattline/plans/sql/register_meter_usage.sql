SELECT *, usage / hours AS usage_per_hour FROM register_usage
