SELECT * FROM users_interests
