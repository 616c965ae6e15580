-- Host-store entries without a name.
SELECT ip, updated_at FROM host_directory
WHERE hostname IS NULL OR trim(hostname) = '' OR lower(hostname) = 'nan'
