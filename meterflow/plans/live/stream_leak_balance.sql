SELECT site_id, utility, day, balance FROM leak_balances WHERE closed
