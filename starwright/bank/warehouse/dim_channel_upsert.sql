SELECT channel_sk, channel_code, channel_name, channel_type, platform_code, active_flag
FROM channels JOIN channels_seen USING (channel_code)
WHERE load_no = 3
UNION ALL SELECT 0, 'UNK', '不明', '不明', '-', false
