-- One host-store entry by address.
SELECT ip, hostname, updated_at FROM host_directory WHERE ip = '172.16.0.10'
