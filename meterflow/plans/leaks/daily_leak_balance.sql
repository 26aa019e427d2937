SELECT site_id, utility, day, metered, used, balance, closed FROM leak_balances
