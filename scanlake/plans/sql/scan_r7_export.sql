-- Typed R7 findings.
SELECT delivery_id, line_no, CASE WHEN (assetipaddress IS NULL OR trim(assetipaddress) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN '' ELSE trim(assetipaddress) END AS assetipaddress,
       CASE WHEN NOT (assetname IS NULL OR trim(assetname) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN assetname END AS assetname,
       CASE WHEN NOT (assetosname IS NULL OR trim(assetosname) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN assetosname END AS assetosname,
       CASE WHEN NOT (rapidid IS NULL OR trim(rapidid) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN trim(rapidid) END AS rapidid,
       CASE WHEN NOT (vulnerabilitytitle IS NULL OR trim(vulnerabilitytitle) IN ('', 'N/A', 'NA', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')) THEN vulnerabilitytitle END AS vulnerabilitytitle,
       CASE WHEN regexp_full_match(trim(vulnerabilityseveritylevel), '[0-9]+') THEN TRY_CAST(trim(vulnerabilityseveritylevel) AS INTEGER) END AS vulnerabilityseveritylevel,
       try_strptime(trim(vulnerabilitytestdate), '%Y-%m-%d %H:%M:%S.%g') AS vulnerabilitytestdate, try_strptime(trim(vulnerablesince), '%Y-%m-%d %H:%M:%S.%g') AS vulnerablesince, sitename
FROM r7_findings
