-- Landed files under the processed-data prefix.
SELECT path, length, modificationTime FROM landed_files
WHERE starts_with(path, 'hdfs://nn1.example.internal:8020/aviation/processed/')
