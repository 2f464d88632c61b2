SELECT id FROM campaigns
