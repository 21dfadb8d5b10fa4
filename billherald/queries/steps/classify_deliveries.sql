-- uses: classed_attempts
SELECT * EXCLUDE (class, moc, place), upper(class) AS answer_class FROM classed_attempts
