-- Reports read back equal the stored results.
SELECT analysis_id, analysis_type, result AS text FROM analyses
