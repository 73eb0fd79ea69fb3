SELECT atm_location_id, provider_name, prefecture_code, city_name, active_flag FROM sites
