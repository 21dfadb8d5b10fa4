-- uses: keep_segment, numbered_organizations
SELECT *,
    (SELECT max(platform_handler) FROM numbered_organizations o WHERE o.fan = l.fan) AS platform_handler,
    (SELECT count(*) FROM numbered_organizations o WHERE o.fan = l.fan) AS copies
FROM keep_segment l
