SELECT * EXCLUDE (stage)
FROM staged_profile
WHERE stage = 'before'
