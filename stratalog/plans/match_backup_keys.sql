-- Listed objects whose decoded key names a database of the default control list and its host.
WITH dbs(db_name, db_host) AS (VALUES ('quartz', 'users'), ('report', 'final'), ('obj-1', '2026.01')),
keys AS (SELECT DISTINCT bucketname, url_decode(key) AS key FROM object_versions)
SELECT k.bucketname, k.key, d.db_name, d.db_host
FROM keys k JOIN dbs d ON contains(k.key, d.db_name) AND contains(k.key, replace(d.db_host, '.', '_'))
