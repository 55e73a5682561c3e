SELECT value FROM log_text
