SELECT id, name FROM campaigns
