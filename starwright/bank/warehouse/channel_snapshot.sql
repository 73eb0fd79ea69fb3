SELECT channel_code, channel_name, channel_type, platform_code, active_flag FROM channels
