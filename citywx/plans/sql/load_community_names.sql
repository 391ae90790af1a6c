SELECT * FROM communities
